"""Wide panel tables with one row per area and period, and the analyses built on them."""
