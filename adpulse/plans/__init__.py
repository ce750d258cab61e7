"""The warehouse build and refresh, and ready-to-run jobs over a folder of tables."""
