-- needs: outcome_labels, first_activation
SELECT user_id, activated_on, outcome FROM outcome_labels JOIN first_activation USING (user_id)
