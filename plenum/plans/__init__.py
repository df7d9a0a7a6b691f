"""Jobs that read a folder of tables and run operators over them."""
