"""The long-running feed processor and its stateful counters."""
