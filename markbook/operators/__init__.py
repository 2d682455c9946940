"""Operators over a :class:`markbook.Book`: reports, grades, checks and changes."""
