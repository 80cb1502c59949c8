"""Card payment processing downstream of bronze: silver, gold, warehouse summaries, the report feed and analytics."""
