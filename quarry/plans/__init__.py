"""End-to-end plans: named reports and jobs over a folder of tables."""
