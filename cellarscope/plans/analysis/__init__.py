"""The analysis pipeline: prompts, replies, advice, alert state, the scheduled run and its replay."""
