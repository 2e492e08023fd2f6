"""Fault, meter and safety analytics for lamps, traffic signals and water mains."""
