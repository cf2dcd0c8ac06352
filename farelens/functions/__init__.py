"""Column expressions for the validation rules and formulas shared by all jobs."""
