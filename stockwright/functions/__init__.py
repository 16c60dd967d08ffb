"""Column expressions shared by the jobs: business definitions, exact arithmetic and dates."""
