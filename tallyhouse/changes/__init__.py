"""Jobs that apply validated, atomic changes to stored tables."""
