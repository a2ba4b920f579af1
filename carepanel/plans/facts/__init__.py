"""Jobs that process tidy ratio facts for any metric."""
