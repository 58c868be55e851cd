"""Readers for warehouse data sources: node responses, ABIs, view calls, uploads and exports."""
