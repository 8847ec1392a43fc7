"""DataFrame-to-DataFrame operators: pure plans, no actions, no clock reads."""
