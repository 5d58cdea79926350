-- The till labels that belong to a payment group.
SELECT * FROM (
    VALUES
        ('CREDIT CARD', 'CREDIT'), ('CREDIT POS', 'CREDIT'),
        ('DEBIT CARD', 'DEBIT'), ('DEBIT POS', 'DEBIT'),
        ('CASH', 'CASH'), ('COINS', 'CASH'),
        ('APP', 'APP'), ('APP WALLET', 'APP')
) AS known (payment_method, label_group)
