"""Column expressions that never raise on invalid input or depend on ANSI mode or time zone."""
