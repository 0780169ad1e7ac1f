"""The study's business logic, implemented as DataFrame transformations."""
