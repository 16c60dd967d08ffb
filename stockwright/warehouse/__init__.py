"""Jobs that write tables. Each makes a single atomic commit, so it is safe to interrupt and rerun."""
