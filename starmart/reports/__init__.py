"""Star schema revenue reports: the seven headline reports, trends, breakdowns and estimates."""
