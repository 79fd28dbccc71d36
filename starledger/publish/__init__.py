"""Publishing: sorted CSV datasets, manifests, audited builds and the dashboard that reads them."""
