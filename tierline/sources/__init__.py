"""Readers and writers: source extracts, JDBC, layers and the session catalog."""

from tierline.sources.extract import read_source
from tierline.sources.layers import (
    LayerWriteResult,
    complete_snapshot,
    layer_is_complete,
    publish_bucketed_layer,
    publish_layer,
    read_layer,
    read_table_by_name,
    register_external_table,
    write_layer,
)
from tierline.sources.workspace import new_run_folder, scratch_root

__all__ = [
    "read_source",
    "LayerWriteResult",
    "complete_snapshot",
    "layer_is_complete",
    "publish_bucketed_layer",
    "publish_layer",
    "read_layer",
    "read_table_by_name",
    "register_external_table",
    "write_layer",
    "new_run_folder",
    "scratch_root",
]
