"""End-to-end jobs that compose operators into a plan and write the results to output tables."""
