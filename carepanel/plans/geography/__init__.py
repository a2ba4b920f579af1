"""Area codes, population estimates, and weights for reapportioning data across boundary changes."""
