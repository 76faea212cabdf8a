"""Job execution utilities: month parameters, scratch storage and completion state for restarts."""
