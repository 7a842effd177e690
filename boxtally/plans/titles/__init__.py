"""Match manually entered sheet titles to chart titles, which can change over time."""
