"""Table sources, topic-record decoding and sinks."""
