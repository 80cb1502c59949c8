"""Platform operations: load monitoring, file retention and the job run log."""
