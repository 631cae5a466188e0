"""Update stored tables as new data arrives, using Structured Streaming or incremental batch runs."""
