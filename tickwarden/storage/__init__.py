"""Table storage, the warehouse, and scratch directories on the shared file system."""
