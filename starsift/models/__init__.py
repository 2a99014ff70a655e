"""Three-class sentiment models used by the scoring operators."""
