"""Output sinks: tables, JSON payloads for a web service, and text reports."""
