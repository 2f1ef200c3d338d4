"""Structured Streaming jobs that incrementally update output tables as files arrive.

Devices upload days late, so no job uses a watermark to drop rows. The state needed for late data
is kept in the output tables rather than in an unbounded state store, and each micro-batch reads
only the time range it affects. Every job resumes from its checkpoint in the warehouse.
"""
