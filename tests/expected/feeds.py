"""Reference implementations of the movement and account jobs."""

from collections import Counter
from itertools import groupby

from tests.expected.data import (
    LOAD_DATE,
    blank,
    group_by_interface_date,
    group_by,
    total,
    typed,
)

AMOUNT_TYPE = "decimal(12,2)"


def amount(row):
    return typed(row.amount, AMOUNT_TYPE)


def get_movement_values(row):
    return (
        row.interface,
        row.movement_id,
        row.account_id,
        typed(row.booked_at, "timestamp"),
        amount(row),
    )


def get_latest_dates(rows):
    return {
        interface: max(row.exec_date for row in interface_rows)
        for interface, interface_rows in group_by(
            rows, lambda row: row.interface
        ).items()
    }


def get_latest_row(rows):
    return max(rows, key=lambda row: (row.exec_date, row.row_id), default=None)


def with_partition_values(data, rows):
    """Yield each row with its partition values: snapshot, date and country."""
    latest_dates = get_latest_dates(rows)
    for row in rows:
        yield (
            row,
            (
                (
                    "LATEST"
                    if row.exec_date == latest_dates[row.interface]
                    else "HISTORIC"
                ),
                row.exec_date,
                data.country(row.interface),
            ),
        )


def _stored(data):
    return group_by(
        data.ods_movements,
        lambda row: (row.interface, row.snapshot, row.exec_date, row.country),
    )


def _find_stale_partitions(data):
    latest_dates = get_latest_dates(
        [row for row in data.ods_movements if row.snapshot == "LATEST"]
    )
    return [
        key
        for key in _stored(data)
        if key[1] == "LATEST" and key[2] < latest_dates[key[0]]
    ]


def load_movements(data):
    for row, partition in with_partition_values(data, data.wanted):
        detail_values = (
            typed(row.currency, "varchar(3)"),
            typed(row.instalments, "int"),
            row.movement_type,
            typed(row.concept, "varchar(40)"),
        )
        core_values = get_movement_values(row)
        yield *core_values[:3], row.card_number, *core_values[
            3:
        ], *detail_values, LOAD_DATE, *partition


def load_accounts_latest(data):
    for row, partition in with_partition_values(data, data.et_accounts):
        if (
            partition[0] == "LATEST"
            and row.interface not in data.listed("no_copy")
            and row.account_status not in (None, "CLOSED")
        ):
            string_values = (
                row.account_id,
                typed(row.holder_name, "varchar(18)"),
                row.tax_code,
                row.account_status,
            )
            yield row.interface, *string_values, typed(
                row.credit_limit, AMOUNT_TYPE
            ), typed(row.opened_on, "date"), LOAD_DATE, *partition


def reload_movements_since(data):
    reloaded_rows = with_partition_values(
        data, [row for row in data.wanted if row.exec_date >= "20211227"]
    )
    new = {
        key: [amount(row) for row, _ in rows]
        for key, rows in group_by(
            reloaded_rows, lambda pair: (pair[0].interface, *pair[1])
        ).items()
    }
    existing = {
        key: [row.amount for row in rows] for key, rows in _stored(data).items()
    }
    return [
        (*key, len(amounts), total(amounts), key in new)
        for key, amounts in (existing | new).items()
    ]


def append_movements_date(data):
    rows = (row for row in data.wanted if row.exec_date == "20211222")
    new = group_by(
        rows,
        lambda row: (
            row.interface,
            "HISTORIC",
            row.exec_date,
            data.country(row.interface),
        ),
    )
    existing = _stored(data)
    for key in new.keys() | existing.keys():
        amounts = [*map(amount, new[key]), *(row.amount for row in existing[key])]
        yield *key, len(amounts), len(new[key]), total(amounts)


def upsert_movements(data):
    existing = group_by(
        data.ods_movements, lambda row: (row.interface, row.movement_id)
    )
    for key, rows in group_by(
        data.wanted, lambda row: (row.interface, row.movement_id)
    ).items():
        latest = get_latest_row(rows)
        if key[1] and all(row.exec_date <= latest.exec_date for row in existing[key]):
            action = "updated" if existing.pop(key) else "inserted"
            yield *get_movement_values(
                latest
            ), LOAD_DATE, latest.exec_date, data.country(latest.interface), action
    for key, rows in existing.items():
        for row in rows:
            yield *key, row.account_id, row.booked_at, row.amount, row.insert_date, row.exec_date, row.country, "kept"


def demote_stale_latest(data):
    partitions = {key: (rows, False) for key, rows in _stored(data).items()}
    for key in _find_stale_partitions(data):
        partitions[key[0], "HISTORIC", *key[2:]] = partitions.pop(key)[0], True
    return [
        (*key, len(rows), total(row.amount for row in rows), demoted)
        for key, (rows, demoted) in partitions.items()
    ]


def ods_partition_counts(data):
    rows_by_date = group_by_interface_date(data.ods_movements)
    stale_partitions = _find_stale_partitions(data)
    for key, rows in _stored(data).items():
        insert_dates, date_rows = [
            row.insert_date for row in rows if row.insert_date is not None
        ], rows_by_date[key[0], key[2]]
        date_count = sum(row.insert_date is not None for row in date_rows)
        partition_count = len({(row.snapshot, row.country) for row in date_rows})
        yield (
            *key,
            len(rows),
            len(insert_dates),
            date_count,
            len(set(insert_dates)),
            partition_count,
            key in stale_partitions,
            key[3] != data.country(key[0]),
        )


def quarantine_movements(data):
    for row in data.wanted:
        fields = vars(row)
        types = {"booked_at": "timestamp", "amount": AMOUNT_TYPE, "instalments": "int"}
        reasons = [
            name for name in ("movement_id", "account_id") if blank(fields[name])
        ]
        reasons += [
            name
            for name, data_type in types.items()
            if not blank(fields[name]) and typed(fields[name], data_type) is None
        ]
        reasons += [
            name
            for name, length in (("currency", 3), ("concept", 40))
            if len(fields[name] or "") > length
        ]
        if reasons:
            yield row.row_id, row.interface, row.exec_date, row.movement_id, reasons


def _group_accounts_by_id(data):
    return group_by(
        (row for row in data.et_accounts if row.account_id), lambda row: row.account_id
    )


def load_movements_with_account(data):
    accounts = _group_accounts_by_id(data)
    for row in data.wanted:
        match = get_latest_row(
            account
            for account in accounts[row.account_id]
            if account.exec_date <= row.exec_date
        )
        state = (
            (
                match.exec_date,
                match.account_status,
                typed(match.credit_limit, AMOUNT_TYPE),
            )
            if match
            else (None, None, None)
        )
        yield row.row_id, row.interface, row.account_id, row.exec_date, amount(
            row
        ), *state


def raw_vs_ods_counts(data):
    datasets = (
        group_by_interface_date(data.et_movements),
        group_by_interface_date(data.wanted),
        group_by_interface_date(data.ods_movements),
    )
    for key in datasets[0].keys() | datasets[2].keys():
        raw_count, expected_count, ods_count = (
            len(dataset[key]) for dataset in datasets
        )
        status_checks = {
            "no_raw": raw_count == 0,
            "match": ods_count == expected_count,
            "not_loaded": ods_count == 0,
            "short": ods_count < expected_count,
        }
        amounts = (
            total(map(amount, datasets[1][key])) or 0,
            total(row.amount for row in datasets[2][key]) or 0,
        )
        yield *key, raw_count, expected_count, ods_count, *amounts, next(
            (status for status, applies in status_checks.items() if applies), "surplus"
        )


def raw_vs_ods_rows(data):
    common_keys = (
        group_by_interface_date(data.et_movements).keys()
        & group_by_interface_date(data.ods_movements).keys()
    )
    raw_counts = Counter(
        (row.interface, row.exec_date, *get_movement_values(row)[1:])
        for row in data.wanted
    )
    ods_counts = Counter(
        (
            row.interface,
            row.exec_date,
            row.movement_id,
            row.account_id,
            row.booked_at,
            row.amount,
        )
        for row in data.ods_movements
    )
    return [
        (*key, raw_counts[key], ods_counts[key])
        for key in raw_counts | ods_counts
        if key[:2] in common_keys and raw_counts[key] != ods_counts[key]
    ]


def repeated_movement_keys(data):
    def count_versions(rows):
        return len(
            {(row.account_id, row.booked_at, row.amount, row.currency) for row in rows}
        )

    for key, rows in group_by(
        data.et_movements, lambda row: (row.interface, row.movement_id)
    ).items():
        if key[1] and len(rows) > 1:
            rows_by_date = group_by(rows, lambda row: row.exec_date)
            duplicate_type = (
                "identical"
                if count_versions(rows) == 1
                else (
                    "conflict"
                    if max(map(count_versions, rows_by_date.values())) > 1
                    else "corrected"
                )
            )
            yield *key, len(rows), count_versions(rows), min(rows_by_date), max(
                rows_by_date
            ), duplicate_type


def orphan_movements(data):
    first_seen = {
        account_id: min(row.exec_date for row in rows)
        for account_id, rows in _group_accounts_by_id(data).items()
    }
    for (interface, exec_date), rows in group_by_interface_date(
        data.et_movements
    ).items():
        account_ids = [row.account_id for row in rows if row.account_id]
        unknown_ids = [
            account_id for account_id in account_ids if account_id not in first_seen
        ]
        early_count = sum(
            first_seen.get(account_id, "") > exec_date for account_id in account_ids
        )
        yield interface, exec_date, len(rows), len(rows) - len(account_ids), len(
            unknown_ids
        ), early_count, len(set(unknown_ids))


def _iter_account_snapshots(data):
    """Yield each interface with its sorted dates and the latest row per account and date."""
    for interface, rows in group_by(
        data.et_accounts, lambda row: row.interface
    ).items():
        accounts = {}
        for row in sorted(
            (row for row in rows if row.account_id), key=lambda row: row.row_id
        ):
            accounts.setdefault(row.account_id, {})[row.exec_date] = row
        yield interface, sorted({row.exec_date for row in rows}), accounts


def account_snapshot_changes(data):
    types = {
        "holder_name": "string",
        "tax_code": "string",
        "account_status": "string",
        "credit_limit": AMOUNT_TYPE,
        "opened_on": "date",
    }
    for interface, dates, accounts in _iter_account_snapshots(data):
        last_two_dates = [None, *dates][-2:]
        for account_id, rows in accounts.items():
            old, new = (
                rows.get(exec_date)
                and {
                    name: typed(vars(rows[exec_date])[name], data_type)
                    for name, data_type in types.items()
                }
                for exec_date in last_two_dates
            )
            changed_columns = [
                name for name in types if old and new and old[name] != new[name]
            ]
            if old != new:
                change_type = (
                    "changed" if changed_columns else "added" if new else "removed"
                )
                yield interface, account_id, *last_two_dates, change_type, changed_columns, old and old[
                    "credit_limit"
                ], new and new[
                    "credit_limit"
                ]


def account_history(data):
    for interface, dates, accounts in _iter_account_snapshots(data):
        next_dates = dict(zip(dates, [*dates[1:], None]))
        for account_id, rows in accounts.items():
            states = {
                exec_date: (row.account_status, typed(row.credit_limit, AMOUNT_TYPE))
                for exec_date, row in rows.items()
            }
            for state, period_dates in groupby(dates, states.get):
                period_dates = list(period_dates)
                valid_to = next_dates[period_dates[-1]]
                if state:
                    yield interface, account_id, period_dates[0], valid_to, *state, len(
                        period_dates
                    ), ("LATEST" if valid_to is None else "HISTORIC")
