"""End-to-end jobs: presets over the operators, reading tables and writing results."""
