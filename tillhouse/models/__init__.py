"""Predictive and statistical models for marketing and pricing, each with an evaluation metric."""
