"""Sources and sinks: raw envelopes, landed API pages and published tables."""
