"""The datasets behind the dashboard's cards, tables, map and timeline."""
