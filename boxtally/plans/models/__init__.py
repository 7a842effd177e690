"""Models trained on the box office charts and game logs."""
