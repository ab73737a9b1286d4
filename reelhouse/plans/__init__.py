"""Pipeline jobs that load the catalogue from source files into the warehouse and export it from there."""
