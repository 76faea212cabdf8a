"""Full loads of the customer, employee, account and product dimensions."""
