"""Native Spark column expressions that propagate nulls and never fail on malformed values."""
