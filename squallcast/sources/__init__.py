"""I/O for tables, uploaded files, exports and temporary storage."""
