"""Data quality audits covering feed data loss, silver table contents and faulty sensors."""
