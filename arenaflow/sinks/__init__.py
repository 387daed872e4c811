"""Writers: table dumps, the snapshot bundle and its publication."""
