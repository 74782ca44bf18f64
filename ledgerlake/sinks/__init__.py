"""Publishing tables: versioned writes, entity replacement, upserts, key checks and reports."""
