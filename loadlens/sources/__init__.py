"""Sources: landed tables, feed pages and the HTTP feed reader."""
