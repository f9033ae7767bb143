"""Long-running Structured Streaming services that resume from their checkpoints."""
