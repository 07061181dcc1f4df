"""Generic DataFrame transformations, independent of the retail schema and the storage layer."""
