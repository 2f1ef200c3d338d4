"""Apply brewers' chat bot commands to the stored tables."""
