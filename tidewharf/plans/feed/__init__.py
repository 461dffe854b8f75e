"""The outbound feed to the CRM: queue, load ledger, requests, audit log and follow-up."""
