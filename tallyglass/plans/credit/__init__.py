"""Setup, services and reports for customers, credit proposals and analyses."""
