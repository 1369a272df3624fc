"""Batch reports and audits. Inputs are raw tables; duplicate rows are counted once."""
