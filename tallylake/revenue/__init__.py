"""Recurring revenue and commission: report measures, revenue movements and customer hierarchies."""
