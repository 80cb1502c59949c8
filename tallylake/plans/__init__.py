"""Multi-stage jobs intended for scheduling. Each can be safely rerun after an interruption at any point."""
