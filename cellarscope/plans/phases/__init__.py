"""Fermentation phases: timelines and audits of the logged verdicts, and rule-based labelling."""
