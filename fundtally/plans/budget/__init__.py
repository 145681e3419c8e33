"""Jobs that report on budget structure, revisions and execution."""
