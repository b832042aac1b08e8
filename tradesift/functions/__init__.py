"""Column expressions used inside the jobs: JSON line checks, typed staging and display labels."""
