"""Jobs that modify an environment by creating tables, writing files and producing run reports."""
