-- uses: card_journey_log
SELECT * EXCLUDE (add_journey) FROM card_journey_log WHERE add_journey = 'JOIN'
