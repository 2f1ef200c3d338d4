"""Recipe and yeast jobs: batch recipe context, recipe search, and actual vs. planned outcomes."""
