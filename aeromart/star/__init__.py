"""The star schema: five dimensions, four fact tables and their load steps."""
