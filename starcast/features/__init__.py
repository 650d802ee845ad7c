"""The eleven features of a user-business pair, and their data-quality reports."""
