"""Reports over the source tables. Each takes a session and a source, which is a ``Warehouse`` or a folder."""
