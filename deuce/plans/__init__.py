"""The tennis model and its jobs: loads, upkeep, deliveries and analyses."""
