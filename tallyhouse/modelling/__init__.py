"""Statistical models fitted on the ledger: allocation, mix adjustment, forecasts and risk."""
