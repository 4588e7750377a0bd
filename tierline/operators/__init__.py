"""DataFrame-to-DataFrame operators: dedupe, checks, sketches, graphs, matching, change feeds."""
