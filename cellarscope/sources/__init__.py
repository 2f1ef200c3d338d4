"""Data sources and sinks: input tables, warehouse tables, payloads and the outbox."""
