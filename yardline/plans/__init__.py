"""End-to-end jobs: each composes operators into one lazy plan over all seasons."""
