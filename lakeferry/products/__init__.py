"""Products: version checks, margins, baskets and recommendations."""
